"""The mart's data model as lazy DataFrame transformations. Nothing in this package writes data."""
