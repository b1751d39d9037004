"""DataFrame operators: row stages, offset and commit-log analysis, payload audits."""
