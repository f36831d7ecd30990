"""DataFrame operators: feed cleaners, reports, presence match and chain match."""
