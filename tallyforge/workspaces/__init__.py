"""Agent run workspaces: file inventories, search and change detection."""
