"""DataFrame transformations behind the queries."""
