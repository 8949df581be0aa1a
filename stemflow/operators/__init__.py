"""DataFrame-to-DataFrame operators with generic column arguments."""
