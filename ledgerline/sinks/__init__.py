"""Writers: message topics and versioned tables."""
