SELECT * EXCLUDE (payCardName, payCardBirthDate) FROM taps
