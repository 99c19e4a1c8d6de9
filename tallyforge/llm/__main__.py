"""`python -m tallyforge.llm QUERY DATA`."""

from tallyforge.catalog import get_package_queries
from tallyforge.cli import main

if __name__ == "__main__":
    main(commands=get_package_queries("llm"))
