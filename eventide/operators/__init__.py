"""DataFrame -> DataFrame building blocks; each works on batch input and,
where the operation is defined for streams, on streaming input too."""
