"""DataFrame-to-DataFrame operators: record filters, parsing, state, rewrites, ordering."""
