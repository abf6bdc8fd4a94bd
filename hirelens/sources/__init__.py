"""Table loaders, file formats and publishing sinks."""
