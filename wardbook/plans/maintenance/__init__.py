"""Jobs that modify existing tables and collections, in place if the target is the source."""
