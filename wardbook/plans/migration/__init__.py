"""Jobs that migrate records between the relational and document models."""
