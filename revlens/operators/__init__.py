"""DataFrame -> DataFrame operators for reviews and the product catalogue."""
