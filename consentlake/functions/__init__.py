"""Column-level helpers shared by the jobs: parsing, validation, rules and ciphers."""
