"""DataFrame transformations that build the report from raw tables without persisting data."""
