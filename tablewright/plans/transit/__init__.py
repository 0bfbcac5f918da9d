"""Bus network routes and stops."""
