"""The reports kept current over a streamed review log."""
