"""Reports on authors, content and conversations."""
