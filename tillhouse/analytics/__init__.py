"""Customer, product, promotion and traffic analyses beyond the standard reports."""
