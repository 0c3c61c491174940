"""Writers for keyed outputs, and console lines for debugging."""
