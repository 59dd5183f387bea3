"""Jobs that load the relational tables or convert deliveries into SQL load scripts."""
