"""Extract typed tables from a crawl archive of HTML pages and JSON payloads."""
