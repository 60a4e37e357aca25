"""DataFrame-to-DataFrame transformations that do not handle paths or publish output."""
