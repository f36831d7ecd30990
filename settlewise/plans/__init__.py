"""Jobs that write report bundles, and the named queries over a folder of feed tables."""
