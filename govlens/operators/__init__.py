"""DataFrame operators: each takes relations and parameters and returns a lazy DataFrame."""
