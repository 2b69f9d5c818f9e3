"""Sources: landed feed documents, JSON-path gateways, alias CSV files, relational tables."""
