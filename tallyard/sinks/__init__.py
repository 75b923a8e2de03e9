"""Publishing reports: payload shaping per kind of store, and the stores themselves."""
