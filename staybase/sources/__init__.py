"""Table declarations, typed scans, batch preparation and snapshot layout."""
