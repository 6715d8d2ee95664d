"""Property, zone, machine and table performance, and floor occupancy."""
