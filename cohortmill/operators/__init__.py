"""DataFrame-to-DataFrame transformations that do not load tables or publish output."""
