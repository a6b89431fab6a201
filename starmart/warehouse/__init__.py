"""The warehouse model: business rules, cleaning, dimensions and facts as DataFrame functions."""
