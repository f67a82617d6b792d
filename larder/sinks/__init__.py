"""Where jobs write: the workspace and its versioned tables."""
