"""Generic DataFrame operators; they know nothing about offers."""
