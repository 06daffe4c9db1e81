"""DataFrame transforms: routing, raw-line rules, event flattening, documents, profiles, schema fitting."""
