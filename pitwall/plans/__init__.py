"""Jobs over a folder of landed tables: history, modeling and batch scoring."""
