-- The seven metrics as they follow a line's caption.
printf(' %-10s    %-10s %-10s %-10s %-10s %-10s %-10s',
       concat(births), concat(avg_mother_average_age), concat(min_mother_average_age),
       concat(max_mother_average_age), concat(avg_average_birth_weight),
       concat(min_average_birth_weight), concat(max_average_birth_weight))
