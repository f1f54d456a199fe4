"""DataFrame transformations. They take their inputs as arguments and are independent of table storage."""
