"""Database metadata models: types, tables, keys, value dictionaries and profiles."""
