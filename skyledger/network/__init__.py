"""Flight operations and the route network: rotations, seats, connections, journeys and reachability."""
