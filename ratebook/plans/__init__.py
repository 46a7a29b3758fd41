"""Jobs over a book folder: read-only results (``jobs``) and publishing jobs (``build``)."""
