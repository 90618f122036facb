"""The customer table and its history, both built from the core system's change data capture (CDC) feed."""
