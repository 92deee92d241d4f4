"""Raw views of stored pages and files, for inspecting a source before loading it."""
