"""DataFrame transformations that define each layer and report. They do not write warehouse tables."""
