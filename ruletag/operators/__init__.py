"""DataFrame operators: matching, latest-per-key, profile merge/upsert and reports."""
