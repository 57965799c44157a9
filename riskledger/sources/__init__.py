"""Sources: landed tables, register exports, REST cell pages and action-plan
payloads and CSV lines."""
