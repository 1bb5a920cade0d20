"""Writers: the atomic table store and the relational export."""
