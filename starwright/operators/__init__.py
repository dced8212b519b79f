"""DataFrame transformations for dimensional modelling, independent of any specific data model."""
