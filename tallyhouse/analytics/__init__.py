"""Read-only analyses of the clean transactions and the warehouse."""
