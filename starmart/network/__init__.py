"""Graph analytics on warehouse data: airport routes, ticket flows and passengers who book together."""
