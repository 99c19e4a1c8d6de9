"""Research document processing: paper feeds, web pages, Markdown outlines and report source lists."""
