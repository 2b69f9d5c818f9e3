"""General DataFrame operators that the football model is built from."""
