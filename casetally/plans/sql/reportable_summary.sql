SELECT * FROM ${reportable_of_all_countries} WHERE country IN ('US', 'China', 'India')
