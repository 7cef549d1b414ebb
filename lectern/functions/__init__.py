"""Column-level building blocks: text cutting, calendar parsing, sampling."""
