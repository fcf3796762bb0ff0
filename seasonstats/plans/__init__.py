"""DataFrame transformations that build the published result sets, and their shared helpers."""
