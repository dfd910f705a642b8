"""Main text extraction from web pages. `main_text` defines the Spark jobs; the other modules run in their tasks."""
