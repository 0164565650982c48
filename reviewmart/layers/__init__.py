"""The data model: each layer's tables are defined as pure functions of the upstream layer."""
