"""Work-item operators: lazy ``DataFrame -> DataFrame`` transformations."""
