"""Landing of delivered files: the public-health feed and the monthly on-time and segment files."""
