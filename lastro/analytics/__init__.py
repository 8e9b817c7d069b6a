"""Performance, risk, exposure and ownership metrics computed from the cleaned fact tables."""
