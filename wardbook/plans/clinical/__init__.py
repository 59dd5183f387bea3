"""Twenty clinical queries, each implemented over both the tables and the document collections."""
