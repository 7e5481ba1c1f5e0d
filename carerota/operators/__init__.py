"""DataFrame transformations designed to tolerate data skew from hot keys."""
