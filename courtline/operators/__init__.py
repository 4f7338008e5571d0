"""DataFrame -> DataFrame building blocks. Every operator works on all games at once."""
