"""Football pipelines: load fixtures, teams, scores, keeper stats and shots from stored pages, and build reports."""
