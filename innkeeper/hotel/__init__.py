"""The hotel warehouse: raw extract schemas, load specs, the star schema and marts."""
