FROM ${flatten_matches}
