"""Reading raw collection sources and writing layers."""
