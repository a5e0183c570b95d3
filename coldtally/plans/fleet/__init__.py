"""Jobs that track the reusable logger fleet: trips, double bookings and fleet size."""
