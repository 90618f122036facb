"""Risk and Finance reports with role-based access control."""
