"""Process revisions to the register, delivered as reissued extracts and monthly change files."""
